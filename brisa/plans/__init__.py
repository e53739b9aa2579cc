"""End-to-end jobs: each reads the landed and stored tables under a root folder."""
