"""Receipt analytics on Spark: load raw JSON exports into a validated warehouse for reporting."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
