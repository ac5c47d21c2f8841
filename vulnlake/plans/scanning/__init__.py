"""Rule-based and model-based source code scans."""
