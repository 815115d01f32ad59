"""The air-quality model: MLlib pipeline, save and load."""
