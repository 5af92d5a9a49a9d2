"""Bronze layer: cast and validate each raw row independently, then accept it or quarantine it with reason codes."""
