"""Raw layers, file formats and the HTTP fetch."""
