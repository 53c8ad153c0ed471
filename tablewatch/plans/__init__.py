"""Jobs: plans that read sources, run operators and write the history tables."""
