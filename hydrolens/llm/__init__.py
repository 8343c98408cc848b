"""Text-corpus operators for language-model training data: filtering, de-duplication, extraction,
search, token accounting and scoring. Nothing else in the library depends on this subpackage."""
