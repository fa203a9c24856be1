"""Plans: the cleaned/enriched layer, the batch job, feed jobs and named reports."""
