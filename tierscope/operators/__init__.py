"""DataFrame-to-DataFrame operators: building the base rows, person features,
K-Means segments, dashboard metrics, regional insights and audits."""
