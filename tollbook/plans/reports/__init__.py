"""Reports of the four metrics over files, raw lines and typed records, overall and by period, proxy or network."""
