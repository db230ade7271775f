"""Multi-step plans: the silver enrichment, gold marts, views and the layered refresh."""
