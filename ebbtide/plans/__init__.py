"""Pipeline jobs that chain the library's steps and persist every layer they produce."""
