"""Distributed hypothesis tests and estimates for any number of experiments of any size."""
