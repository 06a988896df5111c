"""Named jobs: each takes a session and the folder of landed feed tables and
returns a DataFrame.  They compose the operators and hold the defaults."""
