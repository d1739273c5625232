"""Daily positions, mark-to-market profit and loss, and downstream reports on Spark."""
