"""Row-by-row Python reference implementations of the jobs: too slow for production, but easy to verify."""
