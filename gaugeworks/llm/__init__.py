"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package.
"""

from gaugeworks.session import register_pickle_by_value

register_pickle_by_value(__name__)
