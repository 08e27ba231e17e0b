"""Writers and matching readers for the published report files."""
