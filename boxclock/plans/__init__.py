"""Load steps and the pipelines built from them. Each step is logged and atomic."""
