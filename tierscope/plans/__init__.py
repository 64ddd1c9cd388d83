"""Runnable plans: one function per report, the batch build, the API answers
read from the stored table, the late-payment merge, and the expected-result SQL."""
