"""Models: staging, dimensions, fact, marts, reports and checks."""
