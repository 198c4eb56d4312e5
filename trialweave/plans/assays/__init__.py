"""Results of the assays that vendors run on samples."""
