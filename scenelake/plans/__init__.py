"""Job plans: stage jobs, output workspaces and table sinks."""
