"""Operators that prepare a text corpus for training language models."""

from quayside.operators.arrow import pickle_module_by_value

pickle_module_by_value(__name__)
