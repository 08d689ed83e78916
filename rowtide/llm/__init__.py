"""Operators that turn a raw text corpus into training data. Nothing else in rowtide depends on them."""

from rowtide.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
