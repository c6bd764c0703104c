"""Registry of functions that a spec can reference by name."""

from collections.abc import Callable
from typing import Generic, TypeVar

from snapdelta.errors import SpecError

T = TypeVar("T")


class Registry(Generic[T]):
    """Maps names to functions of one kind. Looking up an unknown name raises a SpecError."""

    def __init__(self, kind: str):
        self._kind = kind
        self._functions: dict[str, T] = {}

    @property
    def names(self) -> list[str]:
        return list(self._functions)

    def register(self, name: str) -> Callable[[T], T]:
        """Return a decorator that registers a function under `name`."""

        def decorator(func: T) -> T:
            if name in self._functions:
                raise SpecError(f"{self._kind} {name!r} is registered already")
            self._functions[name] = func
            return func

        return decorator

    def name_of(self, func: T) -> str | None:
        """Return the registered name of `func`, or None if it is not registered."""
        return next(
            (
                name
                for name, registered in self._functions.items()
                if registered is func
            ),
            None,
        )

    def __getitem__(self, name: str) -> T:
        if name not in self._functions:
            raise SpecError(
                f"unknown {self._kind} {name!r}; choose from {', '.join(self._functions)}"
            )
        return self._functions[name]
