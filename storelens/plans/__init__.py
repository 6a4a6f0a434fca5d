"""Plans that combine jobs: report groups, their publication, and per-query entry points."""
