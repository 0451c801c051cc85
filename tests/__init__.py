"""Tests for the wattloom library."""

import os

# The brute-force fits are tiny, so extra BLAS threads would only compete with Spark for CPU cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
