"""DataFrame-to-DataFrame operators: cleaning, profiling, reports and analyses."""
