"""Reading, validating and writing the shop tables and interchange files."""
