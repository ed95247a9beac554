"""Whole jobs that write datasets: the medallion run, catalog walk-throughs, codec and format trials."""
