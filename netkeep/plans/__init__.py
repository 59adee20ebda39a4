"""Multi-step builds: the full mart build and the late-data (as-of) plans."""
