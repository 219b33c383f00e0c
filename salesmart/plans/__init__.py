"""The sales model: cleaning, star schema, marts, analytics and jobs."""
