"""DataFrame-to-DataFrame operators: staging, marts, reports, checks, history."""
