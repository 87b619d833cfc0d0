"""Readers for product feeds and distributor price lists.

Each feed or price file is judged on its own: a file that fails validation
contributes no rows, while the others still load.  Validation is an
aggregate per file, never a loop on the driver.
"""
