"""Graph jobs for entity resolution, ownership chains and shared-claim networks."""
