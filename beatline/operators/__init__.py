"""DataFrame -> DataFrame operators: transforms, analytics and audits."""
