"""Native column expressions; each stays inside whole-stage code generation."""
