"""DataFrame-to-DataFrame jobs: loaders, merges, points, feedback, reports and audit."""
