"""DataFrame -> DataFrame operators: cleaning, profiling, windows and learning."""
