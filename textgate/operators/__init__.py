"""DataFrame-to-DataFrame operators: screening, policies, evaluation, latency and delivery reports."""
