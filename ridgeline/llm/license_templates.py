"""License wording as templates with optional and replaceable regions.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be
missing, and ``<<var;match=N>>`` stands for up to N words of any kind. All
other wording is mandatory. The texts follow the public license notices.
"""

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <<beginOptional>>1<<endOptional>> <<beginOptional>>a<<endOptional>> redistributions "
    "of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "<<beginOptional>>2<<endOptional>> <<beginOptional>>b<<endOptional>> redistributions in binary form must reproduce "
    "the above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution"
)
_BSD_DISCLAIMER = (
    "this software is provided by <<var;match=20>> as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no "
    "event shall <<var;match=20>> be liable for any direct indirect incidental special exemplary or consequential "
    "damages including but not limited to procurement of substitute goods or services loss of use data or profits or "
    "business interruption however caused and on any theory of liability whether in contract strict liability or tort "
    "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage"
)

TEMPLATES = {
    "apache": (
        "licensed under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>> "
        "apache license <<beginOptional>>version 2 0<<endOptional>>"
    ),
    "mit": "<<beginOptional>>the<<endOptional>> mit license <<beginOptional>>mit<<endOptional>>",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including without "
        "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
        "software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice <<beginOptional>>including the next "
        "paragraph<<endOptional>> shall be included in all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "<<var;match=20>> be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the software"
    ),
    "isc-text": (
        "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose "
        "with or without fee is hereby granted provided that the above copyright notice and this permission notice "
        "appear in all copies the software is provided as is and <<var;match=20>> disclaims all warranties with regard "
        "to this software including all implied warranties of merchantability and fitness in no event shall "
        "<<var;match=20>> be liable for any special direct indirect or consequential damages or any damages whatsoever "
        "resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
        "action arising out of or in connection with the use or performance of this software"
    ),
    "bsd-2-text": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-text": (
        f"{_BSD_CONDITIONS} <<beginOptional>>3<<endOptional>> <<beginOptional>>c<<endOptional>> neither the name of "
        "<<var;match=20>> nor the names of its contributors may be used to endorse or promote products derived from "
        f"this software without specific prior written permission {_BSD_DISCLAIMER}"
    ),
    "gpl-notice": (
        "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>gnu<<endOptional>> "
        "general public license <<beginOptional>>version <<var;match=1>><<endOptional>>"
    ),
    "cc-notice": (
        "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by "
        "<<beginOptional>>nc<<endOptional>> <<beginOptional>>sa<<endOptional>> <<beginOptional>>nd<<endOptional>> "
        "<<beginOptional>><<var;match=1>> 0<<endOptional>>"
    ),
    "copyright-notice": "copyright <<beginOptional>>c<<endOptional>> <<var;match=8>> all rights reserved",
}

#: How license texts begin. What follows may differ from the license, so these
#: labels are given only where none of the full texts above stands.
OPENINGS = {
    "mit-opening": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction"
    ),
    "isc-opening": (
        "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose "
        "with or without fee is hereby granted"
    ),
    "bsd-opening": (
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met"
    ),
}

#: Plain phrases and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
