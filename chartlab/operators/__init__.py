"""DataFrame-to-DataFrame operators. None of them collects rows or touches storage."""
