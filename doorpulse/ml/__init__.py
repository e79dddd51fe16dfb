"""Feature preparation, model training and evaluation.

Row-level data stays on the executors. Only model parameters and bounded-size summaries are collected to the driver.
"""

SEED = 42
