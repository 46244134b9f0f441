"""Change data capture: current state, history and audits from a database change log."""
