"""Reports and analyses over curated posts and their features."""
