"""Test inputs and simple, unoptimised Python reference implementations of the jobs."""
