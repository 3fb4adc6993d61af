"""DataFrame-to-DataFrame operators: cleaning, joining, reporting, fetching."""
