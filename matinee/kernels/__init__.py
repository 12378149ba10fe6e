"""The numpy arithmetic that runs inside tasks, on blocks whose size the calling operator bounds."""
