"""Readers and decoders for input tables, vendor responses, directory trees and exchange frames."""
