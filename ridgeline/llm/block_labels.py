"""Hand-labelled text blocks of web pages, the training table for extraction."""

#: Where a block lies: 1 inside page furniture (menu, footer, form, advert,
#: notice, comments), 1 inside a marked main part; then the words and link
#: density of the block, the one before and the one after; then the label.
COLUMNS = (
    "furniture", "main", "words", "links", "words_before", "links_before", "words_after", "links_after", "content",
)
ROWS = [
    # pages with a marked main part
    (0, 1, 9, 0.0, 6, 0.0, 80, 0.0, 1),
    (0, 1, 80, 0.0, 9, 0.0, 45, 0.05, 1),
    (0, 1, 45, 0.05, 80, 0.0, 2, 0.0, 1),
    (0, 1, 2, 0.0, 45, 0.05, 60, 0.0, 1),
    (0, 1, 1, 0.0, 30, 0.0, 12, 1.0, 1),
    (0, 1, 6, 1.0, 40, 0.0, 35, 0.0, 1),
    (0, 1, 5, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 1, 3, 0.0, 20, 1.0, 8, 0.4, 1),
    (0, 1, 25, 0.3, 5, 1.0, 10, 0.2, 1),
    (0, 1, 30, 0.0, 6, 1.0, 2, 0.0, 1),
    (0, 1, 4, 1.0, 5, 1.0, 3, 1.0, 1),
    (0, 1, 12, 0.0, 3, 0.5, 0, 0.0, 1),
    (0, 1, 2, 0.7, 1, 1.0, 1, 0.0, 1),
    # furniture, in or beside a main part
    (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 0, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (1, 0, 40, 0.0, 60, 0.0, 30, 0.0, 0),
    (1, 0, 90, 0.1, 70, 0.0, 0, 0.0, 0),
    (1, 1, 35, 0.0, 50, 0.0, 60, 0.0, 0),
    (1, 1, 4, 0.0, 70, 0.0, 80, 0.0, 0),
    (1, 1, 70, 0.0, 15, 0.0, 25, 0.0, 0),
    (1, 0, 8, 0.2, 90, 0.0, 0, 0.0, 0),
    (1, 0, 3, 0.0, 3, 0.0, 2, 0.0, 0),
    # pages without marks: long text with few links, and what stands between it
    (0, 0, 60, 0.0, 8, 0.0, 70, 0.0, 1),
    (0, 0, 70, 0.1, 60, 0.0, 5, 0.0, 1),
    (0, 0, 25, 0.0, 40, 0.0, 30, 0.1, 1),
    (0, 0, 18, 0.0, 6, 0.0, 0, 0.0, 1),
    (0, 0, 7, 0.0, 50, 0.0, 60, 0.0, 1),
    (0, 0, 6, 0.0, 3, 1.0, 70, 0.0, 1),
    (0, 0, 9, 0.0, 45, 0.0, 20, 0.0, 1),
    (0, 0, 1, 1.0, 1, 1.0, 2, 1.0, 0),
    (0, 0, 4, 1.0, 3, 1.0, 50, 0.0, 0),
    (0, 0, 14, 0.9, 60, 0.0, 11, 1.0, 0),
    (0, 0, 30, 0.8, 4, 1.0, 5, 1.0, 0),
    (0, 0, 5, 0.0, 3, 1.0, 2, 1.0, 0),
    (0, 0, 6, 0.2, 4, 0.5, 0, 0.0, 0),
    (0, 0, 3, 0.0, 4, 1.0, 0, 0.0, 0),
    (0, 0, 8, 0.6, 30, 0.9, 3, 0.0, 0),
]

#: Whole pages without marks, composed after usual layouts: the words, link
#: density and label of each block. Neighbours tell headings and short
#: paragraphs from menus, and footers and teasers from paragraphs.
PAGES = [
    # news story: menu, heading, paragraphs with subheadings, footer
    [(1, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0), (1, 1.0, 0), (8, 0.0, 1), (42, 0.0, 1), (55, 0.05, 1), (3, 0.0, 1),
     (61, 0.0, 1), (5, 0.0, 1), (38, 0.2, 1), (47, 0.0, 1), (2, 1.0, 0), (3, 1.0, 0), (14, 0.0, 0), (2, 1.0, 0)],
    # short heading, then long paragraphs; address and rights between links
    [(2, 1.0, 0), (2, 1.0, 0), (2, 0.0, 1), (70, 0.0, 1), (4, 0.0, 1), (66, 0.25, 1), (1, 0.0, 1), (90, 0.0, 1),
     (1, 1.0, 0), (2, 1.0, 0), (22, 0.0, 0), (1, 1.0, 0), (9, 0.0, 0), (2, 1.0, 0)],
    # dialogue: short paragraphs between longer ones
    [(3, 1.0, 0), (1, 1.0, 0), (4, 0.0, 1), (28, 0.0, 1), (6, 0.0, 1), (19, 0.0, 1), (3, 0.0, 1), (24, 0.0, 1),
     (9, 0.0, 1), (31, 0.0, 1), (5, 0.0, 1), (21, 0.0, 1), (3, 1.0, 0), (1, 1.0, 0), (11, 0.0, 0), (1, 1.0, 0)],
    # encyclopedia: many links in the text, short section headings
    [(2, 1.0, 0), (1, 1.0, 0), (1, 0.0, 1), (58, 0.3, 1), (1, 0.0, 1), (49, 0.22, 1), (2, 0.0, 1), (33, 0.28, 1),
     (64, 0.18, 1), (3, 0.0, 1), (26, 0.24, 1), (4, 1.0, 0), (3, 1.0, 0), (18, 0.1, 0), (2, 1.0, 0), (2, 1.0, 0)],
    # front page of teasers: linked headlines with a line each, no article
    [(1, 1.0, 0), (2, 1.0, 0), (7, 1.0, 0), (13, 0.0, 0), (8, 1.0, 0), (16, 0.0, 0), (6, 1.0, 0), (12, 0.0, 0),
     (9, 1.0, 0), (15, 0.1, 0), (2, 1.0, 0), (10, 0.0, 0), (1, 1.0, 0)],
    # slogan among the menu; story with teasers below
    [(1, 1.0, 0), (6, 0.0, 0), (1, 1.0, 0), (2, 1.0, 0), (7, 0.0, 1), (36, 0.0, 1), (44, 0.1, 1), (8, 0.0, 1),
     (52, 0.0, 1), (6, 1.0, 0), (14, 0.0, 0), (7, 1.0, 0), (17, 0.0, 0), (5, 1.0, 0), (20, 0.0, 0), (3, 1.0, 0)],
    # steps of a manual
    [(2, 1.0, 0), (3, 1.0, 0), (5, 0.0, 1), (23, 0.0, 1), (12, 0.0, 1), (8, 0.0, 1), (17, 0.15, 1), (10, 0.0, 1),
     (27, 0.0, 1), (2, 1.0, 0), (8, 0.0, 0), (2, 1.0, 0), (3, 0.0, 0), (1, 1.0, 0)],
    # footer right behind the last paragraph
    [(1, 1.0, 0), (2, 1.0, 0), (5, 0.0, 1), (48, 0.0, 1), (39, 0.1, 1), (7, 0.0, 0), (1, 1.0, 0), (2, 1.0, 0)],
    [(2, 1.0, 0), (3, 0.0, 1), (29, 0.0, 1), (53, 0.0, 1), (10, 0.0, 0), (2, 1.0, 0), (12, 0.0, 0), (1, 1.0, 0)],
    # a plain text page with no links at all
    [(3, 0.0, 1), (40, 0.0, 1), (35, 0.0, 1), (4, 0.0, 1), (57, 0.0, 1), (30, 0.0, 1)],
    # short notes with nothing around them
    [(1, 0.0, 1), (5, 0.0, 1)],
    [(2, 0.0, 1), (9, 0.0, 1)],
    [(6, 0.0, 1), (3, 0.0, 1), (7, 0.0, 1)],
    [(4, 0.0, 1)],
]


def rows_of(page: list[tuple[int, float, int]]) -> list[tuple]:
    """Rows as in ``ROWS`` for the blocks of a page.

    The same blocks are content in a marked main part, and none in furniture.
    """
    around = [(0, 0.0, 0), *page, (0, 0.0, 0)]
    return [
        (furniture, main, words, links, *before[:2], *after[:2], label)
        for before, (words, links, content), after in zip(around, page, around[2:])
        for furniture, main, label in ((0, 0, content), (0, 1, 1), (1, 0, 0), (1, 1, 0))
    ]


ROWS += [row for page in PAGES for row in rows_of(page)]
