"""Data quality: the checks that gate a load, and audits of keys, numbers, sequences and prices."""
