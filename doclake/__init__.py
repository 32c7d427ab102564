"""A lakehouse for policies, procedures and contracts, and the assistant that cites them."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed. These helpers must reference functions directly, not modules of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
