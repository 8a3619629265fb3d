"""End-to-end jobs for the legacy variant of Moran's I."""
