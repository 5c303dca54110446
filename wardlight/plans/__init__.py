"""The star schema and its analyses, each implemented as a DataFrame transformation."""
