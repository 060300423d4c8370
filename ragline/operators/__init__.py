"""DataFrame-to-DataFrame building blocks of a quality run and its audits."""
