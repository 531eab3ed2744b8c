"""Operators that prepare a text corpus for training language models.

Most take ``docs``, a DataFrame with ``doc_id`` and ``text``. Unless an operator says otherwise:

- a null text is an empty text, and a text of any length is processed whole;
- every input row gives one result row, so repeated rows give repeated results and no rows give none;
- a function named ``with_...`` keeps all other columns, and its results replace columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
