"""Data sources: landing tables, CSV files, directory trees and a hosted model."""
