"""Monthly arrival counts by carrier and airport: cleaning, location enrichment and punctuality rollups."""
