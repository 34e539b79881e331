"""Query plans over a folder of input tables, and the jobs that write results."""
