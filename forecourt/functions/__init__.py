"""JVM-native column expressions for text, numbers, dates, URLs, HTML, JSON and CSV."""
