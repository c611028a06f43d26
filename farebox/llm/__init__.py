"""Operators that prepare text for language-model training. Nothing else in farebox imports this subpackage."""
