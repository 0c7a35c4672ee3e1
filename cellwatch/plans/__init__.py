"""End-to-end jobs: preprocessing, analysis, profiling and reports."""
