"""Column expressions: text and date helpers, security rules, features and decisions. Nothing here runs a job."""
