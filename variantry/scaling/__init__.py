"""Utilities for load balancing and fault tolerance on a cluster: scratch tables, hot keys and ordered scans."""
