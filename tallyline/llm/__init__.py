"""Operators that prepare a corpus for training language models. The rest of the library does not depend on them."""

from tallyline.plans.python_tasks import register_pickle_by_value

register_pickle_by_value(__name__)
