"""Global spatial autocorrelation statistics for detecting incident clustering."""
