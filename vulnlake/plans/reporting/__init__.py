"""Reports on the findings of past scans."""
