"""Log data quality: rejected and repaired lines, duplicates, overlapping files, gaps and late delivery."""
