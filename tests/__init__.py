"""Tests of the library; the folder holding the test tables comes from TEST_DATA_DIR."""
